-- The machine catalogue as it is.
SELECT machine_id, type, model, manufacturer, location, install_date,
       CAST(max_temperature AS DOUBLE) AS max_temperature, CAST(max_vibration AS DOUBLE) AS max_vibration,
       CAST(max_energy_kw AS DOUBLE) AS max_energy_kw
FROM machines
