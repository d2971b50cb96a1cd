"""Models trained on historical data to validate or replace the hand-tuned score."""
