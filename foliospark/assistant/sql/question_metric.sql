SELECT question_id, mart,
       CASE mart
           WHEN 'advisor' THEN CASE
               WHEN regexp_matches(t, 'average client aum|average aum') THEN 'average_client_aum'
               WHEN 'aum' IN t THEN 'total_aum'
               WHEN 'revenue' IN t THEN 'total_revenue'
               WHEN 'commission' IN t THEN 'total_commission'
               WHEN 'clients' IN t THEN 'total_clients'
               WHEN 'sip' IN t THEN 'active_sip_count'
               ELSE 'total_aum' END
           WHEN 'client' THEN CASE
               WHEN 'unit' IN t THEN 'total_units'
               WHEN 'value' IN t THEN 'current_value'
               WHEN 'investment' IN t THEN 'total_investment'
               WHEN 'gain' IN t THEN 'gain_percent'
               WHEN 'loss' IN t OR 'profit' IN t THEN 'gain_loss'
               WHEN 'success' IN t THEN 'gain_percent'
               ELSE 'current_value' END
           WHEN 'scheme' THEN CASE
               WHEN 'nav' IN t THEN 'latest_nav'
               WHEN 'unit' IN t THEN 'units_held'
               WHEN 'return' IN t THEN 'average_return'
               WHEN 'aum' IN t THEN 'total_aum'
               WHEN 'investor' IN t THEN 'investor_count'
               ELSE 'average_return' END
           WHEN 'revenue' THEN if('trail' IN t, 'trail_commission', 'total_revenue')
           WHEN 'sip' THEN CASE
               WHEN 'unit' IN t THEN 'total_units'
               WHEN regexp_matches(t, 'amount|inflow|investment') THEN 'total_sip_amount'
               WHEN 'installment' IN t THEN 'installment_count'
               WHEN 'value' IN t THEN 'current_value'
               WHEN 'nav' IN t THEN 'latest_nav'
               ELSE 'total_sip_amount' END
           WHEN 'redemption' THEN CASE
               WHEN 'unit' IN t THEN 'redeemed_units'
               WHEN 'count' IN t AND 'amount' NOT IN t THEN 'redemption_count'
               ELSE 'redeemed_amount' END
           WHEN 'amc' THEN CASE
               WHEN 'aum' IN t OR 'assets' IN t THEN 'total_aum'
               WHEN 'return' IN t THEN 'average_return'
               WHEN 'investor' IN t THEN 'investor_count'
               WHEN 'scheme' IN t THEN 'scheme_count'
               ELSE 'total_aum' END
       END AS metric,
       coalesce(try_cast(regexp_extract(t, 'top\s*(\d+)', 1) AS BIGINT), 10) AS top_n,
       if(regexp_matches(t, 'lowest|worst|least|bottom|smallest|minimum')
              OR (metric = 'gain_loss' AND 'loss' IN t), 'asc', 'desc') AS sort_order
FROM question_routing JOIN question_texts USING (question_id)
WHERE mart <> 'executive'
