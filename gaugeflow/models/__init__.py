"""Statistical and machine learning models of sensors, fitted on historical readings."""
