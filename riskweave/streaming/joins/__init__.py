"""Alternative joins of scores and profiles that keep less state than the main job."""
