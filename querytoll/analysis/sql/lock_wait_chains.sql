WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ($lock_blockers) WHERE candidates > 0),
paths AS (
    SELECT host, connection_id, start_time, blocker_connection_id AS root_connection_id, blocker_start AS root_start,
           1::BIGINT AS chain_depth
    FROM links
    UNION ALL
    SELECT p.host, p.connection_id, p.start_time, l.blocker_connection_id, l.blocker_start, p.chain_depth + 1
    FROM paths p JOIN links l ON l.host = p.host AND l.connection_id = p.root_connection_id AND l.start_time = p.root_start
)
SELECT * FROM paths QUALIFY chain_depth = max(chain_depth) OVER (PARTITION BY host, connection_id, start_time)
