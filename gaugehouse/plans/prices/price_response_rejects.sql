SELECT response_id, reason, if(reason = 'api_error', body ->> '$.error[0]', NULL) AS first_error
FROM ${judged_responses}
WHERE reason IS NOT NULL
