"""DuckDB SQL for the cells that :mod:`spanbook.jobs.workbook_export` writes."""

EXPORTED_CELLS = """
SELECT trim(email, ' ') AS email_empleado,
       period_start::VARCHAR AS fecha_inicio_periodo, period_end::VARCHAR AS fecha_fin_periodo,
       days_granted::VARCHAR AS dias_asignados, days_taken::VARCHAR AS dias_tomados,
       days_left::VARCHAR AS dias_disponibles, active::VARCHAR AS estado_registro
FROM leave_balances JOIN employees USING (employee_id)
WHERE trim(email, ' ') <> ''
"""
