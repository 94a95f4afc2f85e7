date_trunc('month', {{time $1}})::DATE
