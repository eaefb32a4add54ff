"""Named queries over the input tables, composed from the operators.

Each is a function of a session and a data folder. Those that write take an ``output_dir``, and
those that can be configured take ``settings``. Words used for the score log:

* a *score* is a logged row with a probability from 0 to 1, its copies counting once;
* a *case* is a score that also has a label of 0 or 1. Rescoring an employee makes a new case.

``sql/`` states the same results in plain SQL, for the tests to compare with.
"""
