files AS (SELECT path, NULL::DATE AS batch_date, content FROM bronze_files)
