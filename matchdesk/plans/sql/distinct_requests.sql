-- Each request once. Its four dimension values are also packed into one, in which nulls compare equal.
SELECT DISTINCT *, [communication_method, lead_source, destination, launch_location] AS profile FROM requests
