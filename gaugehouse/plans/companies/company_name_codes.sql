SELECT row_id, company, if(company IS NULL, 0, dense_rank() OVER (ORDER BY company)) - 1 AS name_code FROM companies
