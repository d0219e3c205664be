-- Uses: rule_checks
SELECT *, bool_and(success) OVER (PARTITION BY load_no) AS suite_success
FROM (
    SELECT load_no, rule_id, if(fits, count(*) FILTER (checks), NULL) AS checked,
        if(fits, count(*) FILTER (fails), NULL) AS failed, coalesce(failed = 0, false) AS success
    FROM rule_checks
    WHERE suite = 'transform'
    GROUP BY load_no, rule_id, fits)
