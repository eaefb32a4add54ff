"""Model training, scoring, explanation and persistence.

Every model includes its own fitted preprocessing and provides a ``score`` method, which adds
``predicted_probability`` to a batch or streaming DataFrame of raw features.
"""
