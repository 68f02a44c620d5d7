SELECT 'ended_docs' AS index_name, * FROM ended_docs
UNION ALL BY NAME
SELECT 'live_docs' AS index_name, * FROM live_docs
