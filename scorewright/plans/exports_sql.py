"""DuckDB reference SQL for the expected export contents, computed from the source tables."""

from scorewright.plans.curves_sql import ROC_CURVE
from scorewright.plans.inputs_sql import VALID_PREDICTIONS, NUMERIC_EXAMPLES

LINE_COUNTS_BY_PAIR = f"""
SELECT label, prediction, count(*) AS n_lines FROM {VALID_PREDICTIONS} GROUP BY ALL
"""

ROC_POINTS = f"SELECT fpr, tpr FROM ({ROC_CURVE})"

CONVERTED_EXAMPLES = f"SELECT label, f0, f1, f2, f3, f4 FROM {NUMERIC_EXAMPLES}"
