-- The agreed targets in minutes.
SELECT *
FROM (VALUES ('FAC001', 'ProcessA', 90), ('FAC001', 'ProcessB', 120),
             ('FAC002', 'ProcessA', 90), ('FAC002', 'ProcessB', 120),
             ('FAC003', 'ProcessA', 95), ('FAC003', 'ProcessB', 120)) AS targets(facility_id, process_name, sla_minutes)
