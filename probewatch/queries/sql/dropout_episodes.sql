SELECT * EXCLUDE (episode_id) FROM {{outages}}
