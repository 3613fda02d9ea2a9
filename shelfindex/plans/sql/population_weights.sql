SELECT provincia AS province, poblacion AS population, poblacion / sum(poblacion) OVER () AS weight FROM provinces
