-- The shortest chain from every company to each other one that it owns.
WITH RECURSIVE holdings AS MATERIALIZED (SELECT * FROM {{ownership_edges}}),
chains(holder, held, depth) USING KEY (holder, held) AS (
    SELECT holder, held, 1 FROM holdings
    UNION ALL
    SELECT DISTINCT c.holder, h.held, c.depth + 1
    FROM chains c JOIN holdings h ON h.holder = c.held
    WHERE h.held <> c.holder
      AND NOT EXISTS (FROM recurring.chains r WHERE r.holder = c.holder AND r.held = h.held)
)
SELECT * FROM chains
