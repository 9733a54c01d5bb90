-- doubles: nav
SELECT scheme_id, nav_date, nav
FROM nav_history WHERE scheme_id IS NOT NULL AND nav_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY scheme_id, nav_date ORDER BY received_at DESC, nav) = 1
