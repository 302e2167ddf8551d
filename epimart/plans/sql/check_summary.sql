-- Rules per outcome, all three outcomes present.
SELECT s.status, COUNT(c.status) AS rules
FROM (VALUES ('pass'), ('warn'), ('error')) AS s(status)
LEFT JOIN not_null_checks c ON c.status = s.status
GROUP BY s.status
