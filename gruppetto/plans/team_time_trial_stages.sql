SELECT stage_id, event_id, event_year, stage,
       coalesce(contains(stage_name, '(TTT)'), false) AS is_ttt
FROM race_stages
