-- Every version, with the first run that reaches its sequence number.
WITH reaches AS (
    SELECT
        max(version_seq) FILTER (updated_at <= latest - to_hours(14 * 24)) AS first_reach,
        max(version_seq) FILTER (updated_at <= latest - to_hours(7 * 24)) AS second_reach
    FROM (SELECT *, max(updated_at) OVER () AS latest FROM txn_versions)
)
SELECT
    * EXCLUDE (updated_at),
    CASE
        WHEN version_seq <= (SELECT first_reach FROM reaches) THEN 1
        WHEN version_seq <= (SELECT second_reach FROM reaches) THEN 2
        ELSE 3
    END AS run_no
FROM txn_versions
