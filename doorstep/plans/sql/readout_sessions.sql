-- Shared step: the eligible sessions after the ramp.
SELECT * FROM {enrolled_sessions} WHERE in_readout
