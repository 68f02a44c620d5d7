WITH shown_docs AS (
    SELECT *
    FROM {{all_indices_scan}}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY index_name, doc_id DESC) = 1
)
SELECT * FROM {{four_panels}}
