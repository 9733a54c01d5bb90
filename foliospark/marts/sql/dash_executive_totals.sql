-- doubles: value
SELECT unnest(['Total AUM', 'Total Investment', 'Total Redemption', 'Total Revenue']) AS metric,
       unnest([total_aum::DECIMAL(38, 8), total_investment::DECIMAL(38, 8),
               total_redemption::DECIMAL(38, 8), total_revenue::DECIMAL(38, 8)]) AS value
FROM mart_executive_dashboard
