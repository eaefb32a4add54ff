"""Jobs for a modelling study, from raw exports to a locked, evaluated and documented model.

Each job has its own module, which is also its entry point: ``python -m riskscope.jobs.<name>``.
"""
