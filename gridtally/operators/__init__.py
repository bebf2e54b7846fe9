"""Reusable DataFrame operators shared by the jobs.

The operators handle two table sizes. *Reading-sized* tables grow with the number of households and
can be skewed, with one hot key holding a third of the rows. *Calendar-sized* tables have about one
row per day and segment regardless of the household count, so they are safe to broadcast or use in
an unpartitioned window. Each operator documents which size it is designed for.
"""
