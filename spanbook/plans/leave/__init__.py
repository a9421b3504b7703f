"""Leave balances: validating templates, loading them, and reporting on the stored periods."""
