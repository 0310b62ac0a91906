"""Reference implementation of the linear baseline: a full design matrix and NumPy least squares."""

import numpy as np
import pandas as pd

NUMERIC = ["temp", "hour_of_day", "atemp"]
CATEGORICAL = ["season", "workingday"]


def split_by_time(history: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    hours = np.sort(history.hour.unique())
    is_train = history.hour < hours[len(hours) * 4 // 5]
    return history[is_train], history[~is_train]


def predict(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        medians = {name: train[name].dropna().median() for name in NUMERIC}
        columns = [df[NUMERIC].fillna(medians).fillna(0)]
        for name in CATEGORICAL:
            imputed = df[name].fillna(train[name].mode().min())
            columns += [imputed == value for value in train[name].dropna().unique()]
        return np.column_stack(columns).astype(float)

    x = build_design_matrix(train)
    y = train.total_rentals.to_numpy()
    weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-11)[0]
    return (build_design_matrix(test) - x.mean(axis=0)) @ weights + y.mean()


def compute_metrics(actual: pd.Series, predicted) -> dict:
    residuals = actual - predicted
    mse = (residuals**2).mean()
    r2 = 1 - mse / actual.var(ddof=0) if actual.nunique() > 1 else np.nan
    return {"rmse": mse**0.5, "mae": residuals.abs().mean(), "r2": r2}


def evaluate_linear_model(train: pd.DataFrame, test: pd.DataFrame) -> dict:
    return compute_metrics(test.total_rentals, predict(train, test))


def evaluate_folds(train: pd.DataFrame, n_folds: int = 5) -> pd.DataFrame:
    hours = np.sort(train.hour.unique())
    validation_periods = np.split(
        hours[-(len(hours) // (n_folds + 1)) * n_folds :], n_folds
    )
    results = []
    for fold, period in enumerate(validation_periods):
        validation = train[train.hour.isin(period)]
        metrics = evaluate_linear_model(train[train.hour < period[0]], validation)
        results.append({"fold": fold, "validation_rows": len(validation), **metrics})
    return pd.DataFrame(results)
