WITH RECURSIVE uses AS (
    SELECT * FROM (
        SELECT client_id, unnest([1, 2, 3]) AS kind, unnest([pan, mobile, email]) AS shared
        FROM silver_investors)
    WHERE shared <> '' QUALIFY count(*) OVER (PARTITION BY kind, shared) <= 20
), links AS (
    SELECT DISTINCT one.client_id AS near, other.client_id AS far
    FROM uses AS one JOIN uses AS other USING (kind, shared)
), reached (client_id, relative) AS (
    SELECT client_id, client_id FROM silver_investors
    UNION
    SELECT client_id, far FROM reached JOIN links ON near = relative
)
SELECT client_id, min(relative) AS household_id, count(*) AS household_size
FROM reached GROUP BY client_id
