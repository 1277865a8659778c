SELECT request_id, coalesce(success, 5) AS attempts, success IS NOT NULL AS succeeded,
    statuses[attempts] AS status, [0, 1, 3, 7, 15][attempts] AS waited_s
FROM (SELECT DISTINCT *, list_position(statuses[1:5], 200) AS success FROM request_queue)
