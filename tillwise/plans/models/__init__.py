"""Predictive models trained on the order history.

The forecasting jobs train only on order lines up to a ``cutoff`` and, where possible, return
actuals alongside the predictions. Use an earlier cutoff for a backtest, or a cutoff at the end of
the data for a live prediction.
"""
