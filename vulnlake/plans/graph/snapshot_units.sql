-- uses: snapshot_closure
-- Each repository with the least, and the number, of those that it shares a cycle with.
SELECT there.start AS repository, min(there.reached) AS unit, count(*) AS unit_size
FROM snapshot_closure there JOIN snapshot_closure back ON back.start = there.reached AND back.reached = there.start
GROUP BY ALL
