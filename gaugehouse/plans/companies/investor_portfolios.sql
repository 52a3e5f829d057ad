WITH firsts AS (
    FROM ${parsed_listings} WHERE company IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY company)
), stakes AS (
    SELECT DISTINCT company, industry, valuation_billions, trim(piece, ' ') AS investor
    FROM firsts, unnest(string_split(select_investors, ', ')) AS _(piece)
    WHERE investor <> ''
), industries AS (
    SELECT investor, first(industry ORDER BY n DESC, industry) AS top_industry
    FROM (SELECT investor, industry, count(*) AS n FROM stakes WHERE industry IS NOT NULL GROUP BY ALL)
    GROUP BY investor
), partners AS (
    SELECT investor, count(*) AS co_investors, first(partner ORDER BY n DESC, partner) AS top_partner, max(n) AS shared
    FROM (SELECT own.investor, other.investor AS partner, count(*) AS n
          FROM stakes AS own JOIN stakes AS other ON own.company = other.company AND own.investor <> other.investor
          GROUP BY ALL)
    GROUP BY investor
)
SELECT investor, count(*) AS company_count, coalesce(sum(valuation_billions), 0)::BIGINT AS total_billions, top_industry,
       coalesce(co_investors, 0) AS co_investors, top_partner, coalesce(shared, 0) AS shared_companies
FROM stakes LEFT JOIN industries USING (investor) LEFT JOIN partners USING (investor)
GROUP BY ALL
