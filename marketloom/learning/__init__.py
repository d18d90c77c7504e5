"""Market-timing classifiers, with grid search and stacking.

A grid search needs hundreds of fits, so each model family batches many hyperparameter settings
and folds into a few shared passes over the training data.
"""
