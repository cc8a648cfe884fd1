"""Lineup search: fill a template's slots with distinct players under a salary cap.

The operators share three inputs:

- `pool`: `slate_id`, `player_no`, `position`, `salary` and one column per metric;
- `slots`: `template_id`, `slot`, `position`;
- `runs`: one search per `run_id`, with `slate_id`, `template_id`, `metric`, `cap` and the settings
  `alpha`, `beta`, `evaporation_rate`, `iters` and `q`.

`run_id` and `slate_id` may be numeric or string columns.
"""
