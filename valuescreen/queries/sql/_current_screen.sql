$this_year,
$stored_sources,
$screen_steps
