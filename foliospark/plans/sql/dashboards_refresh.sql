WITH sizes (source, row_count) AS (
    SELECT mart, row_count FROM marts_refresh
    UNION ALL SELECT board, count(*) FROM dash_client_leaders GROUP BY board
    UNION ALL SELECT board, count(*) FROM dash_advisor_scheme_leaders GROUP BY board
    UNION ALL SELECT 'flow ' || board, count(*) FROM dash_flow_leaders GROUP BY board
    UNION ALL SELECT 'totals', count(*) FROM dash_executive_totals
    UNION ALL SELECT 'diversification', count(*) FROM dash_client_diversification
    UNION ALL SELECT 'categories', count(*) FROM dash_category_aum
    UNION ALL SELECT 'revenue trend', count(*) FROM dash_revenue_trend
    UNION ALL SELECT 'redemption trend', count(*) FROM dash_redemption_trend
    UNION ALL SELECT 'net flow', count(*) FROM dash_net_flow
), widgets (widget, source) AS (VALUES
    ('a1', 'executive'), ('a2', 'totals'), ('a3', 'executive'),
    ('b1', 'value'), ('b2', 'best_gain'), ('b3', 'worst_gain'), ('b4', 'client'), ('b5', 'client'),
    ('b6', 'diversification'),
    ('c1', 'advisor_aum'), ('c2', 'advisor_revenue'), ('c3', 'advisor'), ('c4', 'advisor_sips'),
    ('c5', 'advisor'),
    ('d1', 'categories'), ('d2', 'scheme_aum'), ('d3', 'scheme_best'), ('d4', 'scheme_worst'),
    ('d5', 'amc'), ('d6', 'amc'), ('d7', 'scheme'),
    ('e1', 'revenue trend'), ('e2', 'flow advisor_revenue'), ('e3', 'flow scheme_sip_inflow'),
    ('e4', 'flow client_sip_value'), ('e5', 'redemption trend'), ('e6', 'flow scheme_redemptions'),
    ('e7', 'net flow')
)
SELECT widget, coalesce(row_count, 0) AS row_count FROM widgets LEFT JOIN sizes USING (source)
