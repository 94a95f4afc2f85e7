-- An exact division to two places, with halves going away from zero.
((sign($1) * sign($2) * ((abs(($1)::DECIMAL(30, 2) * 20000)::HUGEINT + abs(($2)::DECIMAL(30, 2) * 100)::HUGEINT)
    // nullif(abs(($2)::DECIMAL(30, 2) * 200)::HUGEINT, 0)))::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2)
