WITH $payload_screen
SELECT * EXCLUDE (as_of, screen_year) FROM scored
