WITH printed AS (
    SELECT client_id, gain_loss,
           [coalesce(x, 'None') FOR x IN [
               client_id::VARCHAR, client_name, advisor_name, total_investment::VARCHAR,
               round(current_value, 2)::VARCHAR, round(gain_loss, 2)::VARCHAR,
               gain_percent::VARCHAR, active_scheme_count::VARCHAR, total_units::VARCHAR,
               last_updated_date::VARCHAR]] AS v
    FROM mart_client_portfolio_summary
)
SELECT client_id,
       concat_ws(chr(10),
           'Client ID: ' || v[1], 'Client Name: ' || v[2], 'Advisor Name: ' || v[3],
           'Total Investment: ' || v[4], 'Current Value: ' || v[5], 'Gain Loss: ' || v[6],
           'Gain Percent: ' || v[7], 'Active Scheme Count: ' || v[8], 'Total Units: ' || v[9],
           'Last Updated: ' || v[10], '',
           concat('Narrative: Client ', v[2], ' (ID: ', v[1], ') is managed by advisor ', v[3],
                  '. They have invested a total of Rs.', v[4], ', currently worth Rs.', v[5],
                  '. This portfolio has ', if(gain_loss < 0, 'lost', 'gained'), ' Rs.',
                  round(abs(coalesce(gain_loss, 0)), 2), ', a change of ', v[7], '%. They hold ',
                  v[8], ' active schemes, totaling ', v[9], ' units.'),
           '', 'Keywords: client, customer, portfolio, investment, gain, loss, holdings') AS text
FROM printed
