SELECT unnest(['raw', 'bronze']) AS layer, table_name, row_count FROM raw_load
UNION ALL SELECT 'silver', table_name, rows_out FROM silver_refresh
UNION ALL SELECT 'warehouse', table_name, row_count FROM warehouse_build
UNION ALL SELECT 'mart', mart, row_count FROM marts_refresh
