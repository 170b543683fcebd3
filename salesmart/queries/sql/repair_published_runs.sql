-- uses: audit_published_runs, warehouse_sales_totals
SELECT *, TIMESTAMP '2024-09-24 12:45:00' AS load_at, 'restaged' AS action
FROM warehouse_sales_totals
WHERE run_date IN (SELECT run_date FROM audit_published_runs WHERE staging_mismatches > 0)
UNION ALL
SELECT * EXCLUDE (id), TIMESTAMP '2024-09-24 12:45:00', 'republished'
FROM warehouse_staging
WHERE run_date IN (SELECT run_date FROM audit_published_runs WHERE staging_mismatches = 0 AND NOT agrees)
UNION ALL
SELECT * EXCLUDE (row_no), 'kept'
FROM warehouse_serving
WHERE run_date IN (SELECT run_date FROM audit_published_runs WHERE agrees)
