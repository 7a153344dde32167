runs AS (SELECT DATE 'infinity' AS as_of, unnest([2021, 2022, 2023]) AS screen_year),
$stored_sources,
$screen_steps,
$listed,
yearly AS (SELECT * EXCLUDE (as_of) FROM scored SEMI JOIN listed USING (ticker))
