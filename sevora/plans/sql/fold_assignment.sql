SELECT id, (('0x' || substr(md5('0:' || id::VARCHAR), 1, 8))::BIGINT % 10)::INTEGER AS fold
FROM core WHERE fault_severity >= 0
