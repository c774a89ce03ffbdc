SELECT CAST(count(*) AS BIGINT) AS mock_data_rows FROM sale_rows
