"""Metrics implemented as DataFrame transformations.

Most operators take one of two DataFrames:

* *events*: cleaned rows from `cleaning.clean_events`, one per action, with the date in `dt`;
* *activity*: rows from `activity.user_day_activity`, one per user and day.

Dates are `DateType` throughout. Events can be heavily skewed towards one user, item or day, so no
window function runs over raw events: rows are first aggregated until each group's size is bounded
by the number of days or time intervals.
"""
