::VARCHAR::DECIMAL(38, 18)::DECIMAL(38, 2)::VARCHAR::DOUBLE
