FROM {{ways_within_radius}}
