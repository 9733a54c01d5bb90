WITH layout (mart, fields) AS (VALUES
    ('client', ['total_investment', 'current_value', 'gain_loss', 'active_scheme_count']),
    ('advisor', ['total_aum', 'total_clients', 'total_revenue', 'total_commission',
                 'active_sip_count']),
    ('scheme', ['total_aum', 'average_return', 'investor_count', 'latest_nav']),
    ('amc', ['total_aum', 'average_return', 'investor_count', 'scheme_count']),
    ('executive', ['total_aum', 'total_investment', 'total_redemption', 'total_revenue',
                   'total_clients', 'total_advisors', 'active_schemes', 'active_sips'])
), figures AS (
    SELECT mart, entity_id, metric AS field, coalesce(value, 0) AS value
    FROM mart_figures WHERE entity_id IS NOT NULL
    UNION ALL
    SELECT 'executive', NULL, field, value
    FROM (SELECT COLUMNS(* EXCLUDE (dashboard_date))::DECIMAL(38, 8) FROM mart_executive_dashboard)
        UNPIVOT (value FOR field IN (COLUMNS(*)))
), printed AS (
    SELECT *, field IN ('average_return', 'gain_percent') AS is_percent,
           value * if(is_percent, 10, 1) AS scaled,
           if(abs(scaled) % 2 = 0.5, trunc(scaled), round(scaled))::BIGINT AS whole,
           CASE WHEN is_percent THEN (whole * 0.1)::VARCHAR || '%'
                WHEN field = 'latest_nav' THEN value::DECIMAL(38, 4)::VARCHAR
                WHEN regexp_matches(field, '_count|^active_|_clients|_advisors')
                    THEN format('{:,}', whole)
                ELSE format('Rs.{:,}', whole) END AS shown
    FROM figures
)
SELECT mart, entity_id, list_position(fields, card.field)::INT AS position, card.field,
       card.shown || if(card.field = 'gain_loss', ' (' || change.shown || ')', '') AS text
FROM printed AS card
JOIN layout USING (mart)
LEFT JOIN (FROM printed WHERE field = 'gain_percent') AS change USING (mart, entity_id)
WHERE list_contains(fields, card.field)
