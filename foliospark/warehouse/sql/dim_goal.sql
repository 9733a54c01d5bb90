-- doubles: target_amount
WITH listed AS (
    SELECT received_at, goal.goal_id, trim(goal.goal_name, ' ') AS goal_name, goal.target_amount,
           goal.target_date
    FROM (SELECT received_at, unnest(goals) AS goal FROM investors)
), winners AS (
    SELECT * EXCLUDE (received_at) FROM listed WHERE goal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY goal_id ORDER BY received_at DESC, goal_name, target_amount, target_date) = 1
)
SELECT row_number() OVER (ORDER BY goal_id) AS goal_key, * FROM winners
