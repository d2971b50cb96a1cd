-- Every agent's unrounded sub-scores for every requested profile; null where the default applies.
WITH earned AS {{unrounded_value_scores}}
SELECT
    [communication_method, lead_source, destination, launch_location] AS profile,
    contest.*, first_name || ' ' || last_name AS agent_name, rating, years_of_service, baseline,
    d.score AS at_destination, c.score AS by_method, l.score AS from_source, s.score AS at_location
FROM (SELECT *, unnest((SELECT list(agent_id) FROM agents)) AS agent_id FROM {{profiles}}) AS contest
JOIN {{unrounded_baselines}} USING (agent_id)
LEFT JOIN earned AS d
    ON d.agent_id = contest.agent_id AND d.dimension = 'destination' AND d.dimension_value = destination
LEFT JOIN earned AS c
    ON c.agent_id = contest.agent_id AND c.dimension = 'communication_method'
    AND c.dimension_value = communication_method
LEFT JOIN earned AS l
    ON l.agent_id = contest.agent_id AND l.dimension = 'lead_source' AND l.dimension_value = lead_source
LEFT JOIN earned AS s
    ON s.agent_id = contest.agent_id AND s.dimension = 'launch_location' AND s.dimension_value = launch_location
