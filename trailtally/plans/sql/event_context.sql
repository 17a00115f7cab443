SELECT event_id, page, country_code, user_agent, utm_campaign FROM flat_events
