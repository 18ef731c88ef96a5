"""DuckDB SQL equivalents of the `runs` plans that don't fit a model or read a workbook."""

from farewright.plans.inputs_sql import WITH_MARKET
from farewright.plans.reports_sql import CAPACITY_BY_TYPE, CONFUSION_MATRIX, GROUP_MEANS

REPORT_CELLS = f"""
SELECT 'group_means' AS report, shuttle_type AS row_label, column_label, cell_value
FROM ({GROUP_MEANS}) UNPIVOT INCLUDE NULLS (cell_value FOR column_label IN (COLUMNS(* EXCLUDE (shuttle_type))))
UNION ALL
SELECT 'capacity_by_type', shuttle_type, 'passenger_capacity', passenger_capacity FROM ({CAPACITY_BY_TYPE})
UNION ALL
SELECT 'confusion_matrix', actual::VARCHAR, predicted::VARCHAR, pair_count::DOUBLE FROM ({CONFUSION_MATRIX})"""

OFFER_PRICES = f"{WITH_MARKET} SELECT offer_id, model_version, prediction, missing_features FROM tried_offers"
