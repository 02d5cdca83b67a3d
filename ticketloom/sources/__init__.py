"""Sources for stored tables, text and CSV files, recorded search responses and the live tracker."""
