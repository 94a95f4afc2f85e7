{{integer coalesce(answer ->> '$.Stock.$1', '0')}}
