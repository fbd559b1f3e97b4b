"""User behaviour models fitted on the action logs."""
