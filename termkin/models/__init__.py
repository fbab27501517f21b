"""Machine learning models that extend the recommenders.

Each module provides a function that fits a model as one or more tables, an inference function that
applies those tables to new rows, and a job that runs both and publishes the model to `output`.
"""
