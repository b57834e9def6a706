"""Reference SQL of the table audits, for DuckDB over views named after the tables."""

from __future__ import annotations

from creditlens.plans.audit_jobs import RELATIONS


def _relation(child: str, parent: str, key: str) -> str:
    source = ("(SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test)"
              if parent == "application" else parent)
    orphan = f"NOT EXISTS (SELECT 1 FROM {source} p WHERE p.{key} = c.{key})"
    return f"""
SELECT '{child}' AS child_table, '{parent}' AS parent_table, (SELECT count(*) FROM {child}) AS child_rows,
       (SELECT count(*) FROM {child}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {child})) AS repeated_rows,
       (SELECT count(*) FROM {child} c WHERE {orphan}) AS orphan_rows,
       (SELECT count(DISTINCT {key}) FROM {child} c WHERE {orphan}) AS orphan_keys,
       (SELECT count(DISTINCT {key}) FROM {source} p
        WHERE NOT EXISTS (SELECT 1 FROM {child} c WHERE c.{key} = p.{key})) AS childless_keys"""


HISTORY_KEY_AUDIT_SQL = " UNION ALL ".join(_relation(*r) for r in RELATIONS)
