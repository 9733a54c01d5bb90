-- One row per mart row and metric, with the row's id and name.
FROM (SELECT 'client' AS mart, client_id AS entity_id, client_name AS name,
             COLUMNS('total_|current_|gain_|_count')::DECIMAL(38, 8)
      FROM mart_client_portfolio_summary)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (mart, entity_id, name))))
UNION ALL
FROM (SELECT 'advisor' AS mart, advisor_id AS entity_id, advisor_name AS name,
             COLUMNS('total_|average_|_count')::DECIMAL(38, 8)
      FROM mart_advisor_performance)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (mart, entity_id, name))))
UNION ALL
FROM (SELECT 'scheme' AS mart, scheme_id AS entity_id, scheme_name AS name,
             COLUMNS('total_|average_|_count|units_held|latest_nav')::DECIMAL(38, 8)
      FROM mart_scheme_performance)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (mart, entity_id, name))))
UNION ALL
FROM (SELECT 'amc' AS mart, amc_id AS entity_id, amc_name AS name,
             COLUMNS('total_|average_|_count')::DECIMAL(38, 8)
      FROM mart_amc_business)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (mart, entity_id, name))))
UNION ALL
FROM (SELECT 'revenue' AS mart, NULL AS entity_id, advisor_name AS name,
             COLUMNS('total_revenue|trail_commission')::DECIMAL(38, 8)
      FROM mart_revenue)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (mart, entity_id, name))))
UNION ALL
FROM (SELECT 'sip' AS mart, NULL AS entity_id, scheme_name AS name,
             COLUMNS('total_|current_|_count|latest_nav')::DECIMAL(38, 8)
      FROM mart_sip_analytics)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (mart, entity_id, name))))
UNION ALL
FROM (SELECT 'redemption' AS mart, NULL AS entity_id, scheme_name AS name,
             COLUMNS('redeemed_|_count')::DECIMAL(38, 8)
      FROM mart_redemption_analytics)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (mart, entity_id, name))))
