WITH shown_docs AS {{all_indices_scan}}
SELECT * FROM {{four_panels}}
