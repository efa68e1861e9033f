"""Models trained on behavioural events.

Each job takes a cutoff date and trains only on events up to that date. Any later events are used
only to evaluate the model against a simple baseline; results are written to the model_runs table.
"""
