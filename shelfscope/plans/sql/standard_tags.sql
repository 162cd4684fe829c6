-- The tags of the standing reports.
SELECT unnest(['L1', 'L5', 'LA', 'LZ', 'L10', 'L1E', 'P2S', 'X7']) AS tag
