"""Trip type classifiers, with their feature engineering, validation and hyperparameter tuning.

Each classifier is an immutable set of hyperparameters with a ``fit(examples, class_count)`` method. Examples
have the columns ``visit_id``, ``label`` (a zero-based class index) and ``features`` (an array of doubles). The
fitted model's ``transform`` adds ``probability``, an array with one entry per class.
"""
