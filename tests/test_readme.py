"""Test that the README example runs as written."""

import re
from pathlib import Path

from scorewright.sources.tables import table_path


def test_readme_example_runs(spark, small_tables, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example, {"spark": spark, "source": table_path(small_tables, "numeric_lines")})
    assert "area_under_roc" in capsys.readouterr().out
