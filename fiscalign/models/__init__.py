"""Statistical estimators and machine learning models for panel sales.

Spark aggregates the sales into small groups, such as one tab's daily totals. Any iteration or random sampling on a
group then runs in NumPy inside the task. That code lives in nested functions, which Spark serializes by value, so
executors do not need this package installed.
"""
