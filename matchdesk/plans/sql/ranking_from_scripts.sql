WITH agents AS {{loaded_agents}}, assignments AS {{loaded_assignments}}, bookings AS {{loaded_bookings}}
FROM {{rank_agents}}
