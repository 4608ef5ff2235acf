SELECT DISTINCT gateway_hash AS gatewayname FROM client_sessions WHERE gateway_hash IS NOT NULL
